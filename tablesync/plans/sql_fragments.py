"""DuckDB SQL building blocks for the reference SQL of the parsing queries.

They spell the dialect rules a second, independent way: DuckDB lists are 1-based
and its regular expressions are RE2, where ``$`` only matches at the very end.
"""

# Field whitespace: space, tab, LF, CR, VT, FF and no-break space.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))"


def trim(x: str) -> str:
    return f"trim({x}, {WS})"


def lenient_int(t: str) -> str:
    """Leading integer, hex after 0x, else NULL; NULL outside 64 bits."""
    hexd = f"regexp_extract({t}, '^[+-]?0[xX]([0-9a-fA-F]+)', 1)"
    sig = f"ltrim({hexd}, '0')"
    digits = f"list_transform(string_split(lower({sig}), ''), lambda c: (instr('0123456789abcdef', c) - 1)::HUGEINT)"
    value = f"list_reduce(list_prepend(0::HUGEINT, {digits}), lambda a, b: a * 16 + b)"
    sign = f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?0[xX]') THEN "
        f"(CASE WHEN {hexd} = '' THEN NULL WHEN {sig} = '' THEN 0::BIGINT "
        f"WHEN length({sig}) > 16 THEN NULL ELSE TRY_CAST({sign} * {value} AS BIGINT) END) "
        f"ELSE TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+', 0) AS BIGINT) END)"
    )


def strict_ok(t: str) -> str:
    return (
        f"(regexp_matches({t}, '^[+-]?[0-9]+(_[0-9]+)*$') "
        f"AND TRY_CAST(replace({t}, '_', '') AS BIGINT) IS NOT NULL)"
    )


def strict_int(t: str) -> str:
    return f"(CASE WHEN {strict_ok(t)} THEN TRY_CAST(replace({t}, '_', '') AS BIGINT) END)"


def field(i: int) -> str:
    """Trimmed i-th (0-based) field of ``parts``."""
    return trim(f"parts[{i + 1}]")


def kept_lines(source: str = "export_lines") -> str:
    """CTE ``kept``: lines of ``source`` that the lenient and strict dialects keep, with their fields."""
    return f"""
  kept AS (
    SELECT path, line_no, value, string_split(value, ',') AS parts
    FROM {source}
    WHERE NOT starts_with(value, 'id,') AND len(string_split(value, ',')) = 6
  )"""


KEPT_LINES = kept_lines()

# Stored lines as a line reader returns them from files written in line order:
# a trailing CR and a byte-order mark opening the file removed.
FILE_LINES = """(
    SELECT l.path, l.line_no,
      CASE WHEN l.line_no = min(l.line_no) OVER (PARTITION BY l.path)
           THEN regexp_replace(regexp_replace(l.value, chr(13) || '$', ''), '^' || chr(65279), '')
           ELSE regexp_replace(l.value, chr(13) || '$', '') END AS value
    FROM export_lines l
  )"""

_NAMES = ("id", "name", "age", "city", "department", "salary")
_INTEGER = ("id", "age", "salary")

LENIENT_FIELDS = [(n, lenient_int(field(i)) if n in _INTEGER else field(i)) for i, n in enumerate(_NAMES)]
STRICT_FIELDS = [(n, strict_int(field(i)) if n in _INTEGER else field(i)) for i, n in enumerate(_NAMES)]

LENIENT_SELECT = ", ".join(f"{expr} AS {n}" for n, expr in LENIENT_FIELDS)
STRICT_SELECT = ", ".join(f"{expr} AS {n}" for n, expr in STRICT_FIELDS)
LENIENT_STRUCT = "struct_pack(" + ", ".join(f"{n} := {expr}" for n, expr in LENIENT_FIELDS) + ")"

STRICT_ALL_OK = f"({strict_ok(field(0))} AND {strict_ok(field(2))} AND {strict_ok(field(5))})"
