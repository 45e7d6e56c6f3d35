"""DuckDB SQL equivalents of the cashtag queries."""

from tallyframe.plans.quotes_sql import FINITE_MOVE
from tallyframe.sources.records_sql import MESSAGES_CTE, QUOTES_CTES

ALL_CASHTAG_MENTIONS = f"""with {MESSAGES_CTE}
select id, user_id, generate_subscripts(cashtags, 1)::int as mention_no, unnest(cashtags) as cashtag
from messages
"""

TICKER_PAIR_COMENTIONS = f"""with {MESSAGES_CTE},
held as materialized (
    select line, unnest(list_distinct(cashtags)) as tag
    from (select row_number() over () as line, cashtags from messages)
),
counted as (select *, count(*) over (partition by tag) as n from held)
select a.tag as cashtag_a, b.tag as cashtag_b, count(*) as n_both, a.n as n_a, b.n as n_b,
    n_both / (a.n + b.n - n_both) as overlap
from counted a join counted b on a.line = b.line and a.tag < b.tag
group by a.tag, b.tag, a.n, b.n
"""

TICKER_COUNTS_PER_FILE = f"""with {MESSAGES_CTE}
select file_name, ticker, count(*) as n_messages,
    (sum(count(*)) over (partition by file_name))::bigint as file_messages
from messages where ticker is not null group by file_name, ticker
"""

TOP_TICKERS_PER_HOUR = f"""
select file_name,
    (row_number() over (partition by file_name order by n_messages desc, ticker))::int as sort_pos,
    ticker, n_messages, n_messages / file_messages as share
from ({TICKER_COUNTS_PER_FILE}) qualify sort_pos <= 20
"""

TICKER_AUDIENCE = f"""with {MESSAGES_CTE},
users as (
    select ticker, user_id, count(distinct id) as n from messages
    where ticker is not null group by all
)
select ticker, sum(n)::bigint as n_messages, count(*) filter (user_id <> '') as n_users,
    first(user_id order by n desc, user_id) filter (user_id <> '') as top_user,
    coalesce(max(n) filter (user_id <> ''), 0) as top_user_messages
from users group by ticker
"""

TICKER_BUZZ_AND_RETURNS = f"""with {MESSAGES_CTE}, {QUOTES_CTES},
buzz as (
    select ticker, ticker[2:] as symbol, written::date as quote_day,
        count(distinct id) as n_messages
    from messages where ticker is not null and written is not null group by all
),
moves as (
    select symbol, quote_day,
        case when close_price > open_price then 'gained'
            when close_price < open_price then 'lost' else 'unchanged' end as day_move
    from standing where {FINITE_MOVE}
),
returns as (
    select symbol, quote_day,
        ln(lead(close_price) over (partition by symbol order by quote_day))
            - ln(close_price) as next_log_return
    from good
)
select ticker, quote_day as message_day, n_messages, day_move, next_log_return
from buzz left join moves using (symbol, quote_day) left join returns using (symbol, quote_day)
"""
