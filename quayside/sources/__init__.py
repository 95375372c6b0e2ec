"""Sources: landed files, delimited text, key-value exports, JSON documents."""
