SELECT * EXCLUDE (changed_at)
FROM ${counsel_versions}
QUALIFY 1 = row_number() OVER (
    PARTITION BY counsel_id ORDER BY changed_at DESC, extract_id DESC NULLS LAST)
