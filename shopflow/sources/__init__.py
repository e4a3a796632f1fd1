"""Readers for sightings, visits, footfall and raw log lines; writers for results."""
from shopflow.sources.sinks import (
    json_line,
    summary_json_lines,
    visits_json_lines,
    write_json_lines,
    write_lines,
    write_table,
    write_visits_json_lines,
)
from shopflow.sources.tables import (
    load,
    read_footfall,
    read_probe_log,
    read_probes,
    read_table,
    read_visits,
    register_views,
    table_path,
)

__all__ = [
    "json_line",
    "load",
    "read_footfall",
    "read_probe_log",
    "read_probes",
    "read_table",
    "read_visits",
    "register_views",
    "summary_json_lines",
    "table_path",
    "visits_json_lines",
    "write_json_lines",
    "write_lines",
    "write_table",
    "write_visits_json_lines",
]
