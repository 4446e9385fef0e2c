SELECT
    file_id,
    line_no,
    fields[list_position(header, 'loan_id')] AS loan_id,
    fields[list_position(header, 'customer_id')] AS customer_id,
    fields[list_position(header, 'loan_start_date')] AS loan_start_date,
    fields[list_position(header, 'tenure')] AS tenure,
    fields[list_position(header, 'installment_num')] AS installment_num,
    fields[list_position(header, 'loan_amt')] AS loan_amt,
    fields[list_position(header, 'due_amt')] AS due_amt,
    fields[list_position(header, 'paid_amt')] AS paid_amt,
    fields[list_position(header, 'overdue_amt')] AS overdue_amt,
    fields[list_position(header, 'balance')] AS balance,
    fields[list_position(header, 'snapshot_date')] AS snapshot_date
FROM ${csv_lines}
WHERE is_data AND len(lacking) = 0
