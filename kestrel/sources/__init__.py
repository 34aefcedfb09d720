"""Reading and writing: tables, text, delimited records, JSON, sparse rows, period folders, SequenceFiles, JDBC, bulk export and audits."""
