"""Whole jobs. Each public function takes ``(spark, source_dir)``, reads the tables of
that folder and returns its result as a DataFrame; jobs that write do so under the
session's workspace (see ``marquee.sources.snapshots.workspace``)."""
