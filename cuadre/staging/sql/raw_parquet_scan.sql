SELECT 'tatuajes' AS table_name, workbook_id, row_num,
       [nombre, rut, comuna, telefono, ig, mail, tatuaje, zona, fecha_tattoo, precio,
        metodo_de_pago, lugar_modalidad, estilo, tipo_cliente, canal_adquisicion, notas] AS cells
FROM tatuajes
UNION ALL
SELECT 'arte', workbook_id, row_num, [nombre, fecha, cuadro, precio, estilo, notas]
FROM arte
UNION ALL
SELECT 'maquillaje', workbook_id, row_num, [nombre, fecha, precio, lugar, estilo, notas]
FROM maquillaje
UNION ALL
SELECT 'gastos', workbook_id, row_num,
       [fecha, negocio, descripcion, categoria, monto, metodo_de_pago, notas]
FROM gastos
UNION ALL
SELECT 'retiros', workbook_id, row_num, [fecha, negocio, concepto, monto, motivo, metodo, notas]
FROM retiros
