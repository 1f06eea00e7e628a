"""DuckDB SQL equivalents of the queries in :mod:`quality`."""

from atalaya.plans.common_sql import count_where
from atalaya.plans.text_analysis_sql import with_cleaned_text, with_verdicts

_GOLD_EXAMPLES = """(
    SELECT DISTINCT coalesce(nullif(origin, ''), 'unknown') AS origin, text,
        metadata.gold_label IN ('hateful', '1') AS truth
    FROM raw_posts WHERE text IS NOT NULL AND metadata.gold_label IN ('hateful', '1', 'non-hateful', '0'))"""

DETECTOR_GOLD_EVALUATION_SQL = f"""
SELECT origin, rule_name, {count_where("predicted AND truth")} AS tp, {count_where("predicted AND NOT truth")} AS fp,
    {count_where("truth AND NOT predicted")} AS fn, {count_where("NOT (truth OR predicted)")} AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT origin, truth, unnest(['hate', 'toxic', 'review']) AS rule_name,
          unnest([is_hate_speech, is_hate_speech OR is_terruco, needs_review]) AS predicted
      FROM {with_verdicts(_GOLD_EXAMPLES)})
GROUP BY origin, rule_name
"""

LEXICON_TERM_HITS_SQL = f"""
WITH entries AS (FROM lexicon WHERE kind IN ('hate', 'category', 'side')),
texts AS MATERIALIZED (SELECT msg_id, author, ' ' || folded || ' ' AS padded FROM {with_cleaned_text("raw_posts")}),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY msg_id, kind) = 1 AS sole
    FROM (SELECT DISTINCT msg_id, author, entry_id, kind
          FROM texts
          JOIN (SELECT *, ' ' || strip_accents(lower(term)) || unnest([' ', 's ', 'es ']) AS form FROM entries)
              ON contains(padded, form)))
SELECT entries.*, count(msg_id) AS posts, count(DISTINCT nullif(author, '')) AS authors,
    {count_where("sole")} AS sole_hits
FROM entries LEFT JOIN hits USING (entry_id)
GROUP BY ALL
"""
