"""Generate a small synthetic market dataset with many deliberate data quality issues."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from quoteloom.sources.tables import TABLE_SCHEMAS
from tests.builders import make_message, utc, weekdays, write_parquet_file

SYMBOLS = ["AAA", "AAA", "AAA", "BBB", "aaa", " AAA", "ＡＡＡ", "A|B"]
BAD_CLOCKS = [None, "9:15:00", "24:00:00", "10:00:00\n", "10:00", ""]
BAD_BAR_TIMES = [
    None,
    "2024-02-30 00:00:00",
    "2024-01-23",
    "2024-01-23 24:00:00",
    "junk",
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


class MarketDataGenerator:
    def __init__(self, seed: int = 5):
        self._chance = random.Random(seed)

    def tables(self) -> dict[str, list]:
        watchlist = [
            ("AAA", "historical"),
            ("BBB", "historical"),
            ("NONE", "historical"),
        ]
        return {
            "daily_quotes": self._daily_quotes(),
            "intraday_quotes": self._intraday_quotes(),
            "bar_messages": self._bar_messages(),
            "tick_messages": self._tick_messages(),
            "stored_bars": self._stored_bars(),
            "bar_file_lines": self._file_lines(),
            "watchlists": [
                *watchlist,
                watchlist[0],
                ("AAA", "realtime"),
                ("BBB", "other"),
            ],
        }

    def _mostly(
        self, value: object, anomalies: list, anomaly_rate: float = 0.08
    ) -> object:
        return (
            self._chance.choice(anomalies)
            if self._chance.random() < anomaly_rate
            else value
        )

    def _price(self, scale: float) -> float | None:
        price = self._chance.randrange(1880, 2120, 15) * scale / 100
        return self._mostly(price, [None, 0.0, price * 10, price / 10, -price])

    def _volume(self) -> int | None:
        return self._mostly(
            self._chance.choice([100, 300, 900, 20_000]), [None, 0, -5, 2**33]
        )

    def _bar(self, ticker: str, day: date, price_scale: float = 1000) -> dict:
        return {
            "ticker": self._mostly(ticker, [None], 0.03),
            "time": self._mostly(
                f"{day} 00:00:00", [f"{day} 07:00:00"] * 4 + BAD_BAR_TIMES
            ),
            **{
                name: self._price(price_scale)
                for name in ("open", "high", "low", "close")
            },
            "volume": self._volume(),
        }

    def _trade(self, trade_id: int, second_of_day: int, price_scale: float) -> dict:
        trade_time = f"{second_of_day // 3600:02}:{second_of_day // 60 % 60:02}:{second_of_day % 60:02}"
        return {
            "time": self._mostly(trade_time, BAD_CLOCKS),
            "price": self._price(price_scale),
            "volume": self._volume(),
            "match_type": self._chance.choice(
                ["Buy", "Sell", " BUY ", "ATO", "Bán", "", None]
            ),
            "id": self._mostly(str(trade_id), [None]),
        }

    def _day_in_january(self, min_day: int = 15) -> date:
        return date(2024, 1, self._chance.randint(min_day, 29))

    def _text(self, value: object) -> str:
        text = json.dumps(value, ensure_ascii=False)
        mistyped = text.replace('"volume": 100', '"volume": 100.0')
        return self._mostly(
            text, [text[:-9], "", "503", "[]", f"{text} x", *[mistyped] * 3], 0.15
        )

    def _daily_quotes(self) -> list[dict]:
        rows = []
        for fetch_no in range(20):
            symbol = self._chance.choice(SYMBOLS)
            fetched_at = utc(f"2024-01-29 01:00:00.{fetch_no:06}")
            for row_no in range(1, 8):
                day = self._day_in_january(20)
                row = self._bar(symbol, day, 1) | self._chance.choice(
                    [{}, {"time": str(day)}]
                )
                rows.append(
                    {
                        **row,
                        "symbol": symbol,
                        "fetched_at": fetched_at,
                        "row_no": row_no,
                    }
                )
        return rows + rows[::9]

    def _intraday_quotes(self) -> list[dict]:
        rows = []
        for fetch_no in range(36):
            symbol = self._chance.choice(SYMBOLS)
            fetched_at = utc("2024-01-25 03:00:00.000001") + timedelta(
                minutes=83 * fetch_no
            )
            second_of_day = self._chance.choice([33_000, 41_200, 46_600, 52_900])
            base_trade_id = self._chance.randrange(30) + fetch_no * 20
            for row_no in range(1, self._chance.choice([2, 5, 60, 60])):
                second_of_day += self._chance.choice([0, 0, 1, 7, 60, 61, 300, -20])
                trade = self._trade(base_trade_id + row_no, second_of_day, 1)
                rows.append(
                    {
                        **trade,
                        "symbol": symbol,
                        "fetched_at": fetched_at,
                        "row_no": row_no,
                    }
                )
        return rows + rows[::11]

    def _bar_messages(self) -> list[dict]:
        messages = []
        for offset in range(0, 120, 2):
            key = self._chance.choice(SYMBOLS)
            days = (self._day_in_january() for _ in range(5))
            records = [self._mostly(self._bar(key, day), [None]) for day in days]
            sent_at = f"2024-01-{self._chance.randint(28, 30)} 00:30:00"
            messages.append(
                make_message(
                    offset, self._mostly(key, [None]), sent_at, self._text(records)
                )
            )
        return messages

    def _tick_messages(self) -> list[dict]:
        """Generate out-of-order polling bursts across three days, including just after midnight."""
        start_times = [
            "2024-01-22 03:00:00",
            "2024-01-22 16:55:00",
            "2024-01-24 03:00:00",
        ]
        seconds = [3, 200, 86_000, 86_300, *range(35_400, 36_600, 100), 35_400]
        messages = []
        for offset in range(0, 270, 3):
            key = self._chance.choice(SYMBOLS)
            sent_at = utc(self._chance.choice(start_times))
            sent_at += timedelta(seconds=self._chance.randrange(9) * 75)
            trade_ids = self._chance.sample(range(len(seconds)), 5)
            records = [
                {"ticker": key, **self._trade(n, seconds[n], 1000)} for n in trade_ids
            ]
            messages.append(
                make_message(
                    offset, self._mostly(key, [None]), sent_at, self._text(records)
                )
            )
        return messages

    def _stored_bars(self) -> list[dict]:
        rows = []
        for day in [
            *weekdays(date(2023, 10, 6), 82),
            date(2024, 1, 27),
            date(2024, 1, 28),
        ]:
            for ticker in self._chance.sample(SYMBOLS, 7):
                next_monday = utc(f"{day + timedelta(days=7 - day.weekday())} 00:30:00")
                landed_at = next_monday + timedelta(
                    minutes=self._mostly(0, [30, 20_000], 0.3)
                )
                metadata = {"line_id": 2 * len(rows), "kafka_ts": landed_at}
                rows.append(self._bar(ticker, day) | metadata)
        return rows

    def _file_lines(self) -> list[tuple]:
        timestamps = [
            "2024-01-29T08:00:00.000+07:00",
            "2024-01-29T02:00:00.000Z",
            "noon",
            7,
            None,
        ]
        lines = []
        for i in range(120):
            record = self._bar(self._chance.choice(SYMBOLS), self._day_in_january(26))
            record["kafka_ts"] = self._chance.choice(timestamps)
            record["note"] = self._chance.choice(
                [True, "true", [1], {"a": 1}, "{", 1.0, 1, None]
            )
            lines.append((f"part-{i % 7}.json", i // 7 + 1, self._text(record)))
        return [*lines, ("blanks.json", 1, " \t"), ("blanks.json", 2, "\r")]
