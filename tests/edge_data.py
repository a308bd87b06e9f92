"""A small hand-checked data set with the awkward cases of each rule.

The payments carry an extra ``note`` column that must pass through; an
empty field is NULL. Expected values are worked out by hand at the fallback
rate of 180.
"""

from paylens.plans.context import PaymentsRun
from paylens.sources.tables import Inputs

PAYMENTS = [
    ("o1", "credit_card", 3, 100.00, "ordinary"),
    ("o1", "voucher", 1, 20.00, "second payment on an order"),
    ("o1", None, 1, 5.00, "no method"),
    ("o2", "boleto", 1, 50.00, "canceled order"),
    ("o3", "voucher", 1, 10.00, "unavailable order"),
    ("o3", "voucher", 1, 10.00, "same amount again"),
    ("o3", "credit_card", 1, 30.00, "different amount"),
    ("o4", "debit_card", 1, 40.00, "no status and unknown state"),
    ("o5", "boleto", 1, 60.00, "no state"),
    ("o6", "boleto", 1, 70.00, "unknown customer"),
    ("o9", "boleto", 1, 80.00, "unknown order"),
    ("o1", "not_defined", 1, 0.00, "zero"),
    ("o1", "boleto", 1, -10.00, "negative"),
    ("o1", "credit_card", 0, 25.00, "zero installments"),
    ("o1", "boleto", 1, None, "no amount"),
    ("o1", "boleto", None, 15.00, "no installments"),
]
PAYMENTS_SCHEMA = ("order_id string, payment_type string, payment_installments bigint, "
                   "payment_value double, note string")

ORDERS = [("o1", "c1", "delivered"), ("o2", "c1", "canceled"), ("o3", "c2", "unavailable"),
          ("o4", "c3", None), ("o5", "c4", "shipped"), ("o6", "c9", "delivered")]
ORDERS_SCHEMA = "order_id string, customer_id string, order_status string"

CUSTOMERS = [("c1", "u1", "SP"), ("c2", "u2", "RJ"), ("c3", "u3", "XX"), ("c4", "u4", None)]
CUSTOMERS_SCHEMA = "customer_id string, customer_unique_id string, customer_state string"

STATE_CODES = [("SP", "São Paulo", "Sudeste"), ("RJ", "Rio de Janeiro", "Sudeste")]
STATE_CODES_SCHEMA = "state_code string, state_name string, macro_region string"

FX_SCHEMA = "response_id bigint, requested_at timestamp, source_url string, http_status bigint, body string"


def edge_run(spark, rate=180.0) -> PaymentsRun:
    inputs = Inputs(
        payments=spark.createDataFrame(PAYMENTS, PAYMENTS_SCHEMA),
        orders=spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
        fx_responses=spark.createDataFrame([], FX_SCHEMA),
    )
    return PaymentsRun(spark, "", rate=rate, inputs=inputs,
                       state_codes=spark.createDataFrame(STATE_CODES, STATE_CODES_SCHEMA))
