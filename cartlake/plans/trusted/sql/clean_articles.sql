SELECT DISTINCT id, nombre, rubro,
    if(10 * count(precio) OVER () > 3 * count(*) OVER (), precio, NULL) AS precio,
    if(10 * count(estado) OVER () > 3 * count(*) OVER (), estado, NULL) AS estado,
    if(10 * count(color) OVER () > 3 * count(*) OVER (), color, NULL) AS color
FROM articulos
