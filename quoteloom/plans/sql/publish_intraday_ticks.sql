SELECT * FROM published_ticks
