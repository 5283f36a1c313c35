SELECT sku, name, category, price FROM products
