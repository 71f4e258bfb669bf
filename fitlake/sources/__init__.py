"""Sources and sinks: the lake folder, device exports, the event feed, and outputs."""
