"""Sources: the shelf tables, file selection, corpus lines, stopword lists and text folders."""
