"""String expressions used by the campaign messages, all JVM-side.

``title_case`` capitalises the first letter or digit of every maximal run of
letters and digits and lower-cases the rest, so ``SCI-FI O'NEIL`` becomes
``Sci-Fi O'Neil``. Spark's own ``initcap`` only starts a word after a space
and would give ``Sci-fi O'neil``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else; the pieces tile the string.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Title-case every alphanumeric run; other characters are kept as they are."""
    pieces = F.regexp_extract_all(F.lower(_col(c)), F.lit(_RUNS), 0)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def text(c: Column | str) -> Column:
    """Render a value for a message: integers print plainly, NULL prints as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def render(template: str, **fields: Column | str) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with column values.

    Each value is rendered by :func:`text`, so a NULL field leaves an empty
    gap instead of nulling the whole message (which plain ``concat`` would).
    """
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(text(fields[rest[start + 1:end]]))
        rest = rest[end + 1:]
    return F.concat(*parts) if parts else F.lit("")
