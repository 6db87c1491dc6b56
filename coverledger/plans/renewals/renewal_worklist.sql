-- The expiring policies numbered in calling order.
-- uses: renewal_detail
SELECT entry_id, staff_row, row_number() OVER (ORDER BY urgency, end_date, entry_id, staff_row) AS position,
       row_number() OVER (PARTITION BY sm_name ORDER BY urgency, end_date, entry_id, staff_row) AS manager_position,
       renewal_status, end_date, payment_due, sm_name, agent_name, insured_name, amount
FROM (
    SELECT *, list_position(['due_soon', 'overdue', 'not_due', 'renewed'], renewal_status) AS urgency
    FROM renewal_detail
)
