"""DuckDB SQL equivalent of the ticker export."""

from tallyframe.sources.records_sql import MESSAGES_CTE


def _left_pad_sql(expr: str, width: int) -> str:
    utf16_length = (
        rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"
    )
    return f"repeat(' ', {width} - {utf16_length}) || {expr}"


TICKER_FILE_EXPORT = f"""with {MESSAGES_CTE}
select ticker[2:] as folder,
    concat_ws(chr(9), {_left_pad_sql("id_text", 20)}, {_left_pad_sql("user_id", 20)}, {_left_pad_sql("body", 140)},
        created_at) as line
from messages where ticker is not null
"""
