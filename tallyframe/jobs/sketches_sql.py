"""DuckDB SQL that computes the cells of the portable (MD5) count-min sketch."""

SKETCH_CELLS = """
select sketch_row,
    (('0x' || md5('1:' || sketch_row || ':' || item_key)[:8])::bigint % 272)::int as bucket,
    count(*) as cell_count
from key_arrivals, (values (0), (1), (2)) sketch_rows (sketch_row)
where item_key is not null group by all
"""
