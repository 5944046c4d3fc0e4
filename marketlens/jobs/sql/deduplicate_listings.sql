-- One row per distinct raw listing row (NaN read as NULL, NULLs equal).
SELECT DISTINCT * FROM (
  SELECT id, ItemID, SellerID, brand_name, name_rus, description, CommercialTypeName4,
         CASE WHEN (lower(CAST(COLUMNS(* EXCLUDE (id, ItemID, SellerID, brand_name, name_rus, description, CommercialTypeName4, resolution)) AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE COLUMNS(* EXCLUDE (id, ItemID, SellerID, brand_name, name_rus, description, CommercialTypeName4, resolution)) END, resolution
  FROM listings
)
