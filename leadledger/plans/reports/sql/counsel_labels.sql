SELECT counsel_id, channel, new_insurer, status, counsel_kind, self_family
FROM ${counsel_facts}
