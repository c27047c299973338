"""DuckDB expressions shared by the reference SQL of the jobs.

Each helper returns SQL text for one expression over a column, mirroring a
column function of the library, so the reference SQL states the same rule.
"""


def dec(column: str) -> str:
    """The column as an exact decimal, as the library sums money."""
    return f"TRY_CAST({column} AS DECIMAL(30,6))"


def exact_sum(column: str) -> str:
    """Exact sum of non-null values, returned as a double."""
    return f"CAST(SUM({dec(column)}) AS DOUBLE)"


def half_up_mean(column: str) -> str:
    """Mean rounded half up to cents, exact for values with at most two decimals."""
    cents = f"CAST(round({column} * 100) AS HUGEINT)"
    n = f"COUNT({column})"
    return f"CAST((2 * SUM({cents}) + {n}) // (2 * {n}) AS DOUBLE) / 100"


def month_day_year(column: str) -> str:
    """``M/d/yyyy`` text (one- or two-digit month and day) to a date, else null."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({column}, '%m/%d/%Y') AS DATE) END"
    )


def iso_date(column: str) -> str:
    """``yyyy-MM-dd`` text to a date, else null."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END"
    )


def capitalize_words(column: str) -> str:
    """Word capitalisation for text whose only white space is the space character."""
    return (
        f"array_to_string(list_transform(string_split({column}, ' '), "
        f"lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    )


def uniform(key: str, seed: int) -> str:
    """The seeded draw u(seed, key): first 8 hex digits of md5('<seed>:<key>') over 2**32."""
    return f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0)"
