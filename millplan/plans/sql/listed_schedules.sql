SELECT * FROM schedules WHERE machine IN (SELECT machine FROM export_manifest WHERE export_kind = 'schedules')
