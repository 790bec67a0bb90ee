"""Writers: append-only state tables, once-only batch output, printed lines, JDBC."""
