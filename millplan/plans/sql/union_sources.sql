-- quantities: required_qty, withdrawn_qty
SELECT * FROM components WHERE machine IN (SELECT machine FROM export_manifest WHERE export_kind = 'components')
