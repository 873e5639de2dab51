SELECT * FROM published_ranks
