"""Dictionary codes from the source database, used to filter rows for the fact tables."""

ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_RECEIVED = "1004"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
RATING_NEGATIVE = "1203"
COUPON_UNUSED = "1401"
COUPON_APPLIED = "1402"
PAYMENT_SETTLED = "1602"
