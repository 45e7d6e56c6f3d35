"""DuckDB SQL for the market queries, or for their inputs where SQL can't express the result."""

from tallyframe.plans.quotes_sql import FINITE_MOVE
from tallyframe.sources.records_sql import QUOTES_CTES, YEAR_END_PRICES_CTE, quote_ctes

INDEX_COMOVEMENT = f"""with {QUOTES_CTES}, {quote_ctes("index_quotes", "index_")},
s as (select * from standing where {FINITE_MOVE}),
i as (select * from index_standing where {FINITE_MOVE})
select *,
    (rank() over (partition by symbol order by both_gained + both_lost desc))::int as closeness_rank
from (
    select s.symbol, i.symbol as index_symbol, count(*) as shared_days,
        count(*) filter (s.close_price > s.open_price and i.close_price > i.open_price)
            as both_gained,
        count(*) filter (s.close_price < s.open_price and i.close_price < i.open_price) as both_lost
    from s join i using (quote_day) where year(quote_day) between 2008 and 2013 group by all)
"""

DAILY_MOVES = f"""with {QUOTES_CTES}, {quote_ctes("index_quotes", "index_")}
select is_index, symbol, quote_day, ln(close_price) - ln(open_price) as move
from (select *, false as is_index from standing union all select *, true from index_standing)
where year(quote_day) between 2008 and 2013 and {FINITE_MOVE} and open_price > 0 and close_price > 0
"""

PRICE_BAND_PARTNERS = f"""with {QUOTES_CTES}, {YEAR_END_PRICES_CTE},
pairs as (
    select a.symbol, a.last_cents as price_cents, b.symbol as partner,
        a.last_cents + b.last_cents as total
    from year_end a left join year_end b
        on a.symbol <> b.symbol and a.last_cents + b.last_cents between 9900 and 10100
)
select symbol, price_cents, count(partner) as n_partners,
    first(partner order by abs(total - 10000), partner) as best_partner,
    first(total order by abs(total - 10000), partner) as pair_cents
from pairs group by all
"""

_RETURNS_CTE = """returns as (
    select symbol, quote_day,
        ln(lead(close_price) over (partition by symbol order by quote_day)) - ln(close_price) as r
    from good where year(quote_day) = 2013 qualify r is not null
)"""

SYMBOL_PEER_SEARCH = f"""with {QUOTES_CTES}, {_RETURNS_CTE},
peers as (
    select a.symbol, b.symbol as peer, count(*)::int as n_days,
        round(corr(a.r, b.r), 6) as correlation
    from returns a join returns b on a.quote_day = b.quote_day and a.symbol <> b.symbol
    group by all having n_days >= 30 and least(stddev_samp(a.r), stddev_samp(b.r)) > 1e-6
)
select symbol, side,
    (row_number() over (partition by symbol, side order by sign * correlation, peer))::int as place,
    peer, n_days, correlation
from peers, (values ('most', -1), ('least', 1)) sides(side, sign) qualify place <= 5
"""

RETURN_COVARIANCES = f"""with {QUOTES_CTES}, {_RETURNS_CTE},
held as (select request_id, unnest([s.symbol for s in stocks]) as symbol from invest_requests),
pairs as (
    select distinct a.symbol as symbol_a, b.symbol as symbol_b
    from held a join held b on a.request_id = b.request_id and a.symbol <= b.symbol
)
select symbol_a, symbol_b, count(b.r) as n_days, covar_samp(a.r, b.r) as covariance
from pairs
    left join returns a on a.symbol = symbol_a
    left join returns b on b.symbol = symbol_b and b.quote_day = a.quote_day
group by all
"""
