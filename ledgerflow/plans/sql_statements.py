"""SQL statements (DuckDB dialect) stating what several queries return.

The ``sql/`` folder beside this module holds one statement per query, named
after the query; files starting with ``_`` are shared fragments inserted
with ``{name}`` placeholders.  Tests run these statements over the same
tables with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Fragments in the order they are expanded (a fragment may use the ones before it).
FRAGMENTS = {"best_class": "_best_class.sql", "holdout_eval": "_holdout_eval.sql", "group_settings": "_group_settings.sql", "split": "_split.sql",
             "nb_scores": "_nb_scores.sql", "nb_apply": "_nb_apply.sql",
             "key_types": "_key_types.sql", "types": "_types.sql",
             "tokens": "_tokens.sql",
             "labelled_keyed": "_labelled_keyed.sql",
             "amount": "_amount.sql", "versioned": "_versioned.sql", "requests": "_requests.sql",
             "landing": "_landing.sql"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql_statements() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    fragments = {k: _strip_comments((SQL_DIR / f).read_text()) for k, f in FRAGMENTS.items()}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        text = _strip_comments(path.read_text())
        for k, v in fragments.items():
            text = text.replace("{" + k + "}", v)
        out[path.stem] = text.strip()
    return out
