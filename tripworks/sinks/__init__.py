"""Writers: stored tables, partitioned layouts, merges and JDBC."""
