SELECT signed_up_at, first_deal_at, last_deal_at, member_name, member_login, member_phone,
       member_manager, business_type, primary_affiliation, secondary_affiliation,
       membership, withdrawn, ad_balance, deal_count, total_premium, ad_spend
FROM ${legacy_member_results}
ORDER BY signed_up_at DESC, member_id
