"""Sources and sinks: text files, file tables, reports and the output guard."""
