SELECT doc_id, name, price, img_url, prd_no FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY bulk_file DESC, line_no DESC) AS rn FROM product_docs
) WHERE rn = 1
