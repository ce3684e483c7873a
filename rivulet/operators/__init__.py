"""DataFrame -> DataFrame operators. All run as native Spark plans except where noted
(the frequent-word sketch summarises each partition with pandas)."""
