"""Jobs that connect sources, operators and sinks: feeds, the weekly batch and table maintenance."""
