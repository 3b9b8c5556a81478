-- Each configured sheet with its header row, raw table and required headers.
SELECT *
FROM (VALUES
    (1, 'Tatuajes', 6, 'tatuajes',
     ['Nombre', 'RUT', 'Comuna', 'Teléfono', 'IG', 'Mail', 'Tatuaje', 'Zona', 'Fecha tattoo',
      'Precio ($)', 'Método de Pago', 'Lugar / Modalidad', 'Estilo', 'Tipo Cliente',
      'Canal Adquisición', 'Notas']),
    (2, 'Arte', 6, 'arte', ['Nombre', 'Fecha', 'Cuadro', 'Precio ($)', 'Estilo', 'Notas']),
    (3, 'Maquillaje', 6, 'maquillaje', ['Nombre', 'Fecha', 'Precio ($)', 'Lugar', 'Estilo', 'Notas']),
    (4, '💸 Gastos', 8, 'gastos',
     ['Fecha', 'Negocio', 'Descripción', 'Categoría', 'Monto ($)', 'Método de Pago', 'Notas']),
    (5, '💸 Retiros', 8, 'retiros',
     ['Fecha', 'Negocio', 'Concepto', 'Monto ($)', 'Motivo', 'Método', 'Notas'])
) AS sheets(sheet_order, sheet_name, header_row, table_name, required)
