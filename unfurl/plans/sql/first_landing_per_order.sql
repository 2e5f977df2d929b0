-- First landed version of every order.
SELECT deal_id, filial_id, run_date, window_no, pos, state, deal_date, total_amount FROM order_docs
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date, window_no, pos) = 1
