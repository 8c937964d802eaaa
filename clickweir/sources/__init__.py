"""Sources and sinks: typed tables, raw feeds, text files and topics."""
