SELECT entry.group_code, entry.common_code, entry.common_code_name
FROM common_code entry
WHERE NOT entry.is_delete
  AND entry.common_code IN ('AXA', 'SAMSUNG', 'DEALER_APP', 'CS', 'ACCUMULATE_PENDING')
ORDER BY entry.group_code NULLS LAST, entry.common_code, entry.common_code_name NULLS FIRST
