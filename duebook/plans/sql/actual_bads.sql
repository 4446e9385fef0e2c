SELECT * FROM ${completed_loans} WHERE installment_num = 10
