"""DuckDB SQL equivalents of the hashtag queries."""

from tallyframe.sources.records_sql import MESSAGES_CTE, unicode_upper_sql

_ITEMS_CTE = """items as (
    select list_id, generate_subscripts(hashtags, 1) as p, unnest(hashtags) as item
    from hashtag_lists
)"""

_MESSAGE_TAGS_CTES = f"""{MESSAGES_CTE},
held as materialized (
    select line, unnest(list_distinct(hashtags)) as tag
    from (select row_number() over () as line, hashtags from messages)
),
popular as (select tag from held group by tag order by count(*) desc, tag limit 100)"""

HASHTAG_COMBINATIONS = f"""with {_ITEMS_CTE}
select list_id, a.item as k1, b.item as k2, c.item as k3, d.item as k4, e.item as k5
from items a join items b using (list_id) join items c using (list_id)
    join items d using (list_id) join items e using (list_id)
where a.p < b.p and b.p < c.p and c.p < d.p and d.p < e.p
"""

HASHTAG_PERMUTATIONS = f"""with {_ITEMS_CTE}
select list_id, a.item as k1, b.item as k2, c.item as k3
from items a join items b using (list_id) join items c using (list_id)
where a.p <> b.p and a.p <> c.p and b.p <> c.p
"""

HASHTAG_NEIGHBOUR_PAIRS = f"""with {_ITEMS_CTE}
select a.item as hashtag, b.item as next_hashtag, count(*) as n_pairs,
    count(distinct list_id) as n_lists
from items a join items b using (list_id)
where b.p = a.p + 1 and a.item is not null and b.item is not null
group by all
"""

HASHTAG_LIST_PROFILE = f"""with {_ITEMS_CTE},
firsts as (
    select list_id, {unicode_upper_sql("trim(item, ' ')")} as tag, min(p) as p
    from items where tag <> '' group by all
),
cleaned as (
    select list_id, list(tag order by place) as tags, sum(length(tag)) as n_chars, count(*) as m,
        first(place order by length(tag) desc, place) as longest_no
    from (select *, row_number() over (partition by list_id order by p) as place from firsts)
    group by list_id
)
select list_id, coalesce(len(hashtags), 0)::int as n_items, coalesce(tags, []) as clean_tags,
    coalesce(n_chars, 0)::bigint as n_chars, longest_no::int as longest_no,
    coalesce(m * (m - 1) * (m - 2) * (m - 3) * (m - 4) // 120, 0) as n_combinations
from hashtag_lists left join cleaned using (list_id)
"""

POPULAR_HASHTAGS_PER_MESSAGE = (
    f"with {_MESSAGE_TAGS_CTES} select line, tag from held join popular using (tag)"
)

TOP_HASHTAG_TRIPLES = f"""with {_MESSAGE_TAGS_CTES},
triples as (
    select a.tag as k1, b.tag as k2, c.tag as k3
    from popular a join popular b on a.tag < b.tag join popular c on b.tag < c.tag
),
seen as (
    select a.tag as k1, b.tag as k2, c.tag as k3, count(*) as n
    from held a join held b using (line) join held c using (line)
    where a.tag < b.tag and b.tag < c.tag group by all
)
select k1, k2, k3, coalesce(n, 0) as n_messages from triples left join seen using (k1, k2, k3)
"""

FREQUENT_HASHTAG_SETS = f"""with recursive {_MESSAGE_TAGS_CTES},
subsets as (
    select line, tag as hashtags, tag as last_tag, 1 as set_size from held
    union all
    select line, hashtags || ' ' || tag, tag, set_size + 1
    from subsets join held using (line) where tag > last_tag and set_size < 5
)
select hashtags, set_size, count(*) as n_messages from subsets group by all
having n_messages >= 2 and n_messages * 500 >= (select count(distinct line) from held)
"""
