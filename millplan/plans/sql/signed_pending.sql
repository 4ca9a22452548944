-- quantities: required_qty, withdrawn_qty, pending_qty
SELECT *, required_qty - withdrawn_qty AS pending_qty FROM components
