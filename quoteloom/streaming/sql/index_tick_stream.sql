SELECT * EXCLUDE (msg_offset, record_no, trade_date) FROM tick_deliveries
