"""DuckDB SQL equivalent of the dashboard export."""

DISTINCT_DASHBOARD_EXPORT = r"""
select distinct nullif(team, '') as owner, nullif(dashboard_name, '') as title
from dashboards where not regexp_matches(concat(team, dashboard_name), '[\t\r\n]')
"""
