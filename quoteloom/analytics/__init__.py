"""Reports and indicators over cleaned daily bars and intraday trades."""
