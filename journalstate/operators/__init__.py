"""DataFrame to DataFrame operators over waybill tables, cell exports and journals."""
