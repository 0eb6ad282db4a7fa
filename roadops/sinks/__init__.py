"""Writers: exports, dated snapshots and backups, JDBC staging, the message outbox."""
