"""Writers for the package's outputs: JDBC tables, text, archives, cells, logs."""
