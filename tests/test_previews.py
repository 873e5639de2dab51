"""Tests for the content and timing of store previews, using synthetic bars."""

from datetime import date

from quoteloom.catalog import QUERIES
from quoteloom.functions.times import get_previous_week
from quoteloom.plans import previews
from quoteloom.sinks.index import FolderIndex
from tests.builders import make_bar, collect_sorted_rows, stored
from tests.faults import crashing
from tests.market import write_tables

LONG_NAME = "A_TICKER_OF_MORE_THAN_TWENTY_LETTERS"
BARS = [
    *(
        stored(n, "2024-01-29", make_bar(f"T{n}", "2024-01-22", 100.0, 100.0 - n))
        for n in range(1, 25)
    ),
    *(
        stored(n, "2024-01-29", make_bar(LONG_NAME, "2024-01-22", 100.0, 100.0))
        for n in (30, 31)
    ),
    stored(40, "2024-01-29", make_bar(None, "2024-01-22", 1.0, 2.0)),
]


def test_previews_include_row_numbers_and_section_totals(spark, tmp_path):
    preview_df = QUERIES["application_previews"](
        spark, write_tables(tmp_path, {"stored_bars": BARS})
    )
    assert collect_sorted_rows(
        preview_df, "section", "row_no", "total_rows", "daily_pct_change", "rank_in_day"
    ) == [
        *(("ranked", n, 25, 1.0 - n, n) for n in range(1, 21)),
        *(("store", n, 27, None, None) for n in range(1, 6)),
    ]


def test_counts_and_untruncated_values_are_printed_before_indexing(
    spark, tmp_path, capsys
):
    with crashing(FolderIndex, "write", after_it=False):
        QUERIES["application_previews"](
            spark, write_tables(tmp_path, {"stored_bars": BARS})
        )
    store_output, ranked_output = capsys.readouterr().out.split("Ranked bars")
    assert all(
        fragment in store_output.replace(" ", "")
        for fragment in ("|27|25|", f"|{LONG_NAME}|2|1|")
    )
    assert store_output.startswith("Sample of the store") and LONG_NAME in ranked_output


def test_missing_store_is_logged_and_has_empty_preview(site, caplog):
    previews.show_store(site.store)
    assert "is empty" in caplog.text
    assert (
        previews.build_preview(
            site.store, get_previous_week(date(2024, 1, 31))
        ).collect()
        == []
    )
