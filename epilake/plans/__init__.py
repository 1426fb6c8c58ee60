"""Batch jobs for bronze loads, the silver table, the export and archive replays."""
