"""Jobs: functions of (spark, folder) that read a folder's tables and compose operators."""
