SELECT * FROM published_bars
