"""Whole jobs over a folder of tables: what a data team schedules."""
