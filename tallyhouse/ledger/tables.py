"""Output tables of the ledger jobs.

Decisions, bookings, allotments and closings are journals: once written, their rows are never recomputed. The other
tables are derived from the journals and the register, and are fully overwritten.
"""

from tallyhouse.sources.warehouse import Table

# The status of every processed request, and the transfer entries booked into the register.
HOLDER_EDITS = Table("holder_edit_decisions")
TRANSFER_DECISIONS = Table("transfer_decisions")
CHANGE_DECISIONS = Table("transfer_change_decisions")
RIGHTS_DECISIONS = Table("rights_decisions")
BOOKINGS = Table("transfer_bookings")

# Transfer outputs as originally requested.
SHARE_BALANCES = Table("share_balances")
SHARE_STATEMENTS = Table("share_statements")
REFUSED_TRANSFERS = Table("refused_transfers")

# Transfer outputs restated for amendments and cancellations.
RESTATED_TRANSFERS = Table("restated_transfers")
RESTATED_BALANCES = Table("restated_balances")
REFUSED_CHANGES = Table("refused_changes")

# Holder additions, renames and deletions rejected to preserve register integrity.
REFUSED_HOLDER_EDITS = Table("refused_holder_edits")

# Rights issues.
ALLOTMENTS = Table("rights_allotments", key=("issue_id",))
CLOSINGS = Table("rights_closings")
ISSUES = Table("rights_issues", key=("issue_id",))
RIGHTS_BALANCES = Table("rights_balances")
RIGHTS_MOVEMENTS = Table("rights_movements")
REFUSED_RIGHTS_REQUESTS = Table("refused_rights_requests")

# Meetings.
BALLOTS = Table("ballots", key=("symbol", "party", "vote_date"))
REFUSED_SIGN_INS = Table("refused_sign_ins")

# Extracts of the register for use outside the back office.
RECIPIENTS = Table("notice_recipients")
PROTECTED_REGISTER = Table("protected_register")
