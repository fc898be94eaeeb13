"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements read the tables as views named ``resale_raw``,
``town_lookup``, ``storey_bands``, ``report_requests`` and
``landed_csv_lines``. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from estatekit.oracles.sql import QUERIES


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return dict(QUERIES)
