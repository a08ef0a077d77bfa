"""Table readers with declared schemas, CSV landing parser and JSON request parser."""
