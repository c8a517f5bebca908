"""Codes stored in the source tables and their display labels."""

# Counsel statuses used by the business rules.
QUOTING = "QUOTING"
PENDING = "ACCUMULATE_PENDING"
COMPLETED = "JOIN_COMPLETED"
CANCELLED = "JOIN_CANCELLED"
LOST = "CLOSED"
SIGNED_STATUSES = (PENDING, COMPLETED)

# Log type for status transitions; call and memo logs only repeat the current status.
STATUS_CHANGE = "STATUS_CHANGE"

# Advertising-credit ledger entry types, statuses, and the source of system-generated entries.
ACCRUAL = "ACCUMULATE"
WITHDRAWAL = "WITHDRAW"
ENTRY_PENDING = "PENDING"
ENTRY_COMPLETED = "COMPLETED"
SYSTEM_SOURCE = "SYSTEM"

# Test account markers: "test" in Korean for names, and in English for logins.
TEST_NAME_MARKER = "테스트"
TEST_LOGIN_MARKER = "test"

NEW_CAR_DEALER = "NEW_CAR_DEALER"

# Report labels for sales channels, insurers, statuses and dealers.
CHANNEL_LABELS = {"DEALER_APP": "딜러앱", "RENEWAL": "갱신", "CS": "CS"}
OTHER_CHANNEL_LABEL = "기타"
INSURER_LABELS = {
    "AXA": "AXA손해보험",
    "CARROT": "캐롯손해보험",
    "DB": "DB손해보험",
    "HANA": "하나손해보험",
    "HANHWA": "한화손해보험",
    "HEUNGKUK": "흥국화재",
    "HYUNDAI": "현대해상",
    "KB": "KB손해보험",
    "LOTTE": "롯데손해보험",
    "MERITZ": "메리츠화재",
    "SAMSUNG": "삼성화재",
}
STATUS_LABELS = {PENDING: "지급대기", COMPLETED: "가입완료"}
RENEWAL_LABEL = "갱신"
NEW_BUSINESS_LABEL = "신규"
DEALER_SUB_TYPE_LABELS = {"IMPORTED": "수입", "DOMESTIC": "국산"}
UNCLASSIFIED_DEALER_LABEL = "미분류"
ASSOCIATE_MEMBER_LABEL = "준회원"
FULL_MEMBER_LABEL = "정회원"

# Eligibility condition statuses and their labels as an overall verdict.
PASS = "PASS"
FAIL = "FAIL"
UNKNOWN = "UNKNOWN"
VERDICT_LABELS = {PASS: "조건 충족", FAIL: "조건 미충족", UNKNOWN: "확인 필요"}
