"""DuckDB reference queries for team dashboards."""

TEAM_SIZES = (
    "select nullif(team, '') as team, count(*) as size from dashboards group by 1"
)

TOP_TEAMS = f"""
select (row_number() over (order by size desc, team nulls last))::int as sort_pos, team, size
from ({TEAM_SIZES}) qualify sort_pos <= 20
"""
