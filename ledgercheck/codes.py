"""Code values stored by the ledger and the warehouse system."""

# ledger_flows.flow_type; a freeze does not change the balance.
CREDIT = 0
DEBIT = 1
FREEZE = 2

# ledger_flow_marks.mark: a provisional debit, and the credit that reverses it.
ESTIMATE = "estimate"
REVERSAL = "reversal"

# charge_type of ledger flows and ledger orders.
OPEN = 0
SETTLED = 1
HELD = 2
UNSETTLED = (OPEN, HELD)

# ledger_orders.business_type and billing_documents.ds_code.
OUTBOUND = "so"
RETURN = "as"
OTHER = "ot"
VALUE_ADDED = "va"

# Fee codes for customer payments and transfer order handling.
TOP_UP_FEE = "TOPUP"
TRANSFER_FEE = "FBAO"

# ledger_balances.kind, and the examine_status of an approved bill.
CURRENT_BALANCE = "current"
BILL_BALANCE = "bill"
APPROVED = 1

# wms_orders.order_status of a deleted order, and order_type of a transfer.
DELETED_ORDER = 0
TRANSFER_ORDER = 10

# billing_documents.bb_status of a document that has not been voided.
VALID_DOCUMENT = "y"

# billing_lines: bi_create_type of a manually entered fee, and the lowest verified bi_status.
MANUAL_ENTRY = 1
VERIFIED = 2

# balance_log.cbl_type.
LOG_DEBIT = 2
LOG_CREDIT = 3

# storage_charge.wsc_type: whether reference_code refers to a receipt or a reservation.
RECEIPT_CHARGES = (1, 3)
RESERVATION_CHARGE = 2

# wms_products.contain_battery of a standalone battery.
PURE_BATTERY = 2

# Labels expected by consumers of the result tables: "order" and "pure battery".
ORDER_LABEL = "订单"
PURE_BATTERY_LABEL = "纯电"
