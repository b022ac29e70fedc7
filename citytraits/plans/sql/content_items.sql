-- uses: items
SELECT item.* FROM items
