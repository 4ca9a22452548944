-- Every due date text that has one of the accepted forms, with its value.
SELECT DISTINCT due_raw AS raw,
       try_strptime(trim(due_raw, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%Y']) AS due_at
FROM receipts
WHERE regexp_full_match(due_raw, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d\.\d\d\.\d{4}) *')
