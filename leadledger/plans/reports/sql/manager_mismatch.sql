SELECT counsel_id, counsel_manager, member_manager, manager_mismatch
FROM ${counsel_parties}
