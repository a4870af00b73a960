"""Fact tables and reports for carts, orders, payments, refunds and coupons."""
