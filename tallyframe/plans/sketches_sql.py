"""DuckDB reference queries for checksums and the exact values that the sketches estimate."""

CYCLIC_CHECKSUMS = """
with elements as (
    select n, z, batch_no, ((item_key::hugeint - 1) % n + n) % n + 1 as element
    from key_arrivals, (values (4, 3), (1000003, 1)) groups (n, z)
),
sums as (
    select n, z, batch_no, count(element) as n_keys,
        ((coalesce(sum(element - z), 0) + z - 1) % n + n) % n + 1 as total
    from elements group by n, z, batch_no
)
select n as group_order, batch_no, z as group_identity, n_keys, total::int as checksum,
    (((2 * z - total - 1) % n + n) % n + 1)::int as inverse
from sums
"""

KEY_COUNTS = """
select item_key, count(*) as actual from key_arrivals where item_key is not null group by all
"""

DAILY_KEY_COUNTS = """
select make_timestamp(epoch_us(seen_at))::date as seen_day, item_key, count(*) as actual
from key_arrivals where item_key is not null and seen_at is not null group by all
"""

WEEKLY_KEY_COUNTS = f"""
select seen_day, item_key,
    (sum(actual) over (order by seen_day range interval 6 days preceding))::bigint as week_rows,
    (sum(actual) over (partition by item_key order by seen_day range interval 6 days preceding))
        ::bigint as actual
from ({DAILY_KEY_COUNTS})
"""

FEED_JOIN_SIZES = """
with counts as (
    select feed, item_key, count(*) as n from key_arrivals
    where feed is not null and item_key is not null group by all
),
feeds as (select feed, sum(n)::bigint as n_rows from counts group by feed)
select a.feed as feed_a, b.feed as feed_b, a.n_rows as rows_a, b.n_rows as rows_b,
    (select coalesce(sum(x.n * y.n), 0)::bigint from counts x join counts y using (item_key)
        where x.feed = a.feed and y.feed = b.feed) as actual
from feeds a join feeds b on a.feed <= b.feed
"""
