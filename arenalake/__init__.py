"""arenalake: Spark jobs for the telemetry lake of a multiplayer arena game.

The lake has four zones. Raw JSON files land first, then the same rows as
Parquet in the standard zone under ``<table>/YYYY/MM/DD/`` folders named for the
landing day. Staging collapses duplicate copies into ``year=/month=/day=``
partitions. The output zone holds ``game_metrics`` and ``message_flow``. Every
transform takes and returns DataFrames, so Catalyst plans each job as a whole.
"""

__all__ = ["contracts"]
