"""DuckDB reference SQL for the raw input audit."""

from tallyframe.sources.records_sql import (
    EMPLOYEES_CTE,
    COUNTY_ENTRIES_CTE,
    HOLDINGS_CTE,
    MESSAGES_CTE,
    CENSUS_RECORDS_CTE,
)


def _line_counts_sql(raw_table: str, valid_cte: str) -> str:
    return f"""select '{raw_table}' as input_name, count(*) as n_lines,
        (select count(*) from {valid_cte}) as n_usable, count(*) filter (raw_line = '') as n_blank,
        count(*) - count(distinct raw_line) as n_repeats
    from {raw_table}"""


RAW_INPUT_AUDIT = f"""with {CENSUS_RECORDS_CTE}, {COUNTY_ENTRIES_CTE}, {MESSAGES_CTE}, {HOLDINGS_CTE}, {EMPLOYEES_CTE}
select input_name, n_lines, n_usable, n_blank, n_lines - n_usable - n_blank as n_malformed,
    n_repeats
from (
    {_line_counts_sql("census_lines", "records")}
    union all {_line_counts_sql("county_lines", "entries")}
    union all {_line_counts_sql("message_lines", "messages")}
    union all {_line_counts_sql("holding_lines", "holdings")}
    union all {_line_counts_sql("employee_lines", "employees")})
"""
