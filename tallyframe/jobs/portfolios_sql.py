"""DuckDB SQL equivalent of the allocation job."""

from tallyframe.plans.budgets_sql import purchase_ctes
from tallyframe.sources.records_sql import VALID_REQUESTS_CTE

PORTFOLIO_ALLOCATIONS = f"""with recursive {VALID_REQUESTS_CTE}, {purchase_ctes()}
select request_id, shares, cost_cents from allocations
"""
