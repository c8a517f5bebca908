"""Reports, audits and warehouse loads for a car-insurance brokerage, as Spark jobs.

Partner *members*, mostly car dealers, refer customers. Each referral is a *counsel*, a sales
lead that a *manager* may turn into a *contract* covering one or more vehicles.
"""

from leadledger.config import Filters, Grades, Mappings, MemberType, Period, Policy
from leadledger.sources.store import StoredTable
from leadledger.sources.tables import Tables

__all__ = [
    "Filters",
    "Grades",
    "Mappings",
    "MemberType",
    "Period",
    "Policy",
    "StoredTable",
    "Tables",
]
