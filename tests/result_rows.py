"""Results of small jobs as sorted tuples."""


def _sort_key(v):
    if isinstance(v, (list, tuple)):
        return (1, tuple(_sort_key(x) for x in v))
    return (0, (v is not None, v if v is not None else 0))


def rows(df, *cols):
    """Collect a small test result as sorted tuples (nulls first)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_sort_key)
